"""DataFrame-to-DataFrame transformations that neither accept paths nor publish output."""
