"""DataFrame-to-DataFrame operators over hourly counts and the sensor register."""
