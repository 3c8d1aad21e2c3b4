SELECT * FROM pivot_wide
