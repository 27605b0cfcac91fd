SELECT * FROM common_steps
