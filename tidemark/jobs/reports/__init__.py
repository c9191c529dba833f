"""Business reports and exports served by the warehouse. Orders are included regardless of status."""
