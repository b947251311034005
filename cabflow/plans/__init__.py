"""Jobs: each public function of (spark, data_dir) builds one result from the trip tables."""
