SELECT * FROM output_ag
