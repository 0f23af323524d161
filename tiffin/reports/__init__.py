"""Reports on menus, orders and loyalty accounts."""
