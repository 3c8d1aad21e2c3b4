SELECT * FROM general_ok
