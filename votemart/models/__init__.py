"""Models trained on votes and images, each with an evaluation metric on held-out data."""
