"""Model training and scoring over bounded blocks of rows."""
