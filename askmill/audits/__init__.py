"""Data quality audits that detect rows the reports would silently drop or miscount."""
