"""Models fitted on current laps: driver ratings, tyre wear, forecasts and strategy advice."""
