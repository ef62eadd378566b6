"""DataFrame operators for dimensional modelling that stay distributed under key skew."""
