"""Jobs that derive buyer and learner features from purchases."""
