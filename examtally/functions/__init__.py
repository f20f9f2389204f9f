"""Column expressions shared by the operators, and NumPy kernels that run on executors."""
