SELECT * FROM feedback_keys
