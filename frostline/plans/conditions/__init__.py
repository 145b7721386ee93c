"""Each container's conditions over time: episodes, smoothed series and roll-ups."""
