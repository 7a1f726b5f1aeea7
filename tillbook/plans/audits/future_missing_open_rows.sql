SELECT * FROM future_days WHERE open IS NULL
