"""Fleet dashboard datasets: current status, daily trends and approximate historical metrics."""
