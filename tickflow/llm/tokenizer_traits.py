"""Infer from a tokenizer's config whether distinct words can be encoded instead of whole texts.

Only steps with known behaviour qualify. Any other config falls back to encoding whole texts, which is
always correct.
"""

import string
from typing import NamedTuple

PLAIN_ENDINGS = ".,"

# Steps use the JSON format of the tokenizers library. These normalizers never act across ASCII whitespace and
# change only the case of ASCII words.
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = [
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "NFKC"},
    {"type": "NFKD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# These pre-tokenizers discard all whitespace, keep letters together and split them from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTES_ONLY = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}


class TokenizerTraits(NamedTuple):
    """Tokenizer properties that enable word-level fast paths.

    ``by_word``: a text's token ids are the concatenated ids of its words, regardless of the ASCII whitespace
    between them.

    ``plain_words``: in addition, a word of ASCII letters is passed to the model lowercased and unsplit, with
    any trailing period or comma as a separate piece.
    """

    by_word: bool
    plain_words: bool


def infer_traits(config: dict) -> TokenizerTraits:
    """Infer a tokenizer's traits from its parsed JSON config."""
    normalizers = _flatten_steps(config.get("normalizer"), "normalizers")
    splitter, *remaining_steps = _flatten_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    added_tokens = config.get("added_tokens") or []
    by_word = (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and splitter in [*_WORD_SPLITTERS, {"type": "WhitespaceSplit"}]
        and all(_BYTES_ONLY.items() <= step.items() for step in remaining_steps)
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
    has_plain_added_token = any(
        set(token["content"]) <= set(string.ascii_letters + PLAIN_ENDINGS)
        for token in added_tokens
    )
    plain_words = (
        _LOWERCASE in normalizers
        and splitter in _WORD_SPLITTERS
        and not has_plain_added_token
    )
    return TokenizerTraits(by_word, by_word and plain_words)


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if step["type"] == "Sequence"
        else [step]
    )
