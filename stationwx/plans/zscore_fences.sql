-- Three-sigma bounds of both temperatures measured on the IQR survivors.
WITH m AS ({iqr_survivor_moments})
SELECT column_name, mean - 3 * stddev AS lower, mean + 3 * stddev AS upper FROM m
