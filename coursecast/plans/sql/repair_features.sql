SELECT * FROM repaired
