"""Generic DataFrame -> DataFrame operators, driven by the specs in herbarium.model."""
