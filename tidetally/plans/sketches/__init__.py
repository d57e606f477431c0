"""Plans that compute approximate results from sketches, within stated error bounds."""
