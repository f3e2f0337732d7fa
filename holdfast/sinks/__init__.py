"""Writers for spreadsheets, dashboard feeds and versioned tables."""
