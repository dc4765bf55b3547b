"""End-to-end plans: the cleaning chain, the staging model, the quality
report and the full load with versioned publishing and CSV export."""
