"""Machine learning models for the shop's data. Each is fitted on a training split and applied to unseen rows."""
