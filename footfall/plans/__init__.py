"""Multi-step plans: staging, full and incremental refreshes, exports."""
