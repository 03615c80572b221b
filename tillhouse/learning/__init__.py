"""Machine learning models for customers, products and revenue, trained and scored on Spark."""
