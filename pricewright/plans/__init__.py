"""Pipeline jobs for the drug tables, composed from the operators, features and models."""
