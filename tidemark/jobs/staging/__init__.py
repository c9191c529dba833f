"""Jobs that stage CSV files for loading and process the files staged by earlier runs."""
