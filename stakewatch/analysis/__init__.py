"""Reports for traders, investigators and data engineers."""
