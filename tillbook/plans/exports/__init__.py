"""Loading, cleaning, joining and exporting."""
