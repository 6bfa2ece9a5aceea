"""Jobs: each public function takes a session and a data folder (or DataFrames and
paths) and returns a DataFrame, writing tables where the job's purpose is to write."""
