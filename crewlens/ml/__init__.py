"""The attrition model: features, encoding, sampling, training on MLlib, evaluation and scoring."""
