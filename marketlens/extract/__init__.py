"""Parse saved pages, API responses and posted forms into typed rows, with a rejection reason for invalid input."""
