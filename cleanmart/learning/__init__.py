"""Parameters and data corrections learned from labelled data rather than configured manually."""
