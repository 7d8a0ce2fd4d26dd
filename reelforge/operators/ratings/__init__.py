"""Rating statistics, train/test splits and hit labels."""
