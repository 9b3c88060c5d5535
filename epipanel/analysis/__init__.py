"""Reports and analyses: rankings, waves, outcomes, reporting patterns and dashboard datasets."""
