"""Models trained on historical loads or matches to impute missing values and flag issues the static rules miss."""
