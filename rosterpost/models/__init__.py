"""Predictive models trained with MLlib. One in five labeled rows is held out to evaluate accuracy."""
