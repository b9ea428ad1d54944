SELECT * FROM trades WHERE abs(delay_us) <= 600000000
