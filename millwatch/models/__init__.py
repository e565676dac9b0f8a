"""Training, persistence and inference for the models that predict concentrate quality."""
