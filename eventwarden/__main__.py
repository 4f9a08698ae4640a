from eventwarden.cli import main

main()
