WITH {loaded_model}
SELECT * FROM messages
