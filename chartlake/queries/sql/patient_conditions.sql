SELECT * FROM diagnosed_profiles
