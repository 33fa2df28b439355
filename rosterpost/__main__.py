from rosterpost.cli import main

main()
