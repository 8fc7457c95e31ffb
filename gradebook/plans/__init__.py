"""Reports over the warehouse, and the batch jobs that build and maintain it."""
