"""Multi-step plans: the warehouse model graph, features, model, explanations, scenarios."""
