"""Models that use Spark for training and inference."""
