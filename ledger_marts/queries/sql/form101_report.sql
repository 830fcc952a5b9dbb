SELECT * FROM form101
