SELECT * FROM feature_signup
