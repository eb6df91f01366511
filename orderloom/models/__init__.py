"""ML alternatives to the rule-based fraud detection, price imputation, restocking and recommendations."""
