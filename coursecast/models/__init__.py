"""Model training, evaluation, tuning and explanation. Every fit is a distributed MLlib job."""
