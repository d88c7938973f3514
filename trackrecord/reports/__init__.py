"""Read-only views of the inputs and stores: dashboards, audits, performance and risk."""
