"""Iterative link and category graph algorithms. Each step is materialized, so executor loss reruns only one step."""
