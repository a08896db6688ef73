"""Where reports and stream results are written."""
