"""Cross-validated classifiers and the feature matrix they are trained on."""
