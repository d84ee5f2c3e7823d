WITH {loaded_model}
SELECT * FROM appointments
