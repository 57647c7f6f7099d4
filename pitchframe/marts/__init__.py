"""Tables derived from the tracking data for coaches and analysts: movement, possession, passing."""
