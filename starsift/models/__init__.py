"""TF-IDF features, classifiers, and the model registry."""
