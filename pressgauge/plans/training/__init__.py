"""Jobs that train and compare models and run end-to-end studies."""
