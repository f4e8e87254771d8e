"""Fitted preprocessing, model training, feature selection and validation on MLlib."""
