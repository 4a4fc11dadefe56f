"""Analytical reports and audits over the bronze, silver and gold layers."""
