"""DataFrame -> DataFrame building blocks of the demand and elasticity pipeline."""
