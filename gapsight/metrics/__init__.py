"""Gap rates, rankings, alerts, samples and sketches."""
