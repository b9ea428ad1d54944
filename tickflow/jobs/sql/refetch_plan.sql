SELECT * FROM planned_calls
