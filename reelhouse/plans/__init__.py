"""Models, KPIs, reports and the runnable jobs built from them."""
