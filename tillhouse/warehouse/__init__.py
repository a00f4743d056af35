"""The modelled layers: wide silver tables, the gold star schema, and the datasets exported to dashboards."""
