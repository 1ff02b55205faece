SELECT * FROM leaders
